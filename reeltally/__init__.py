"""Movie-rating analytics, abuse detection and recommendations on Apache Spark."""
