"""The matrix-factorisation recommender: training, storage, serving and evaluation."""
