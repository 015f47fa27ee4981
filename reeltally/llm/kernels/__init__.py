"""The steps of the corpus operators that run inside tasks, on one tile of rows at a time."""
