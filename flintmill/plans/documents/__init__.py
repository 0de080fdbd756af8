"""Line tokenization and word statistics for plain-text documents."""
