"""Input table readers and result storage on a shared file system."""
