"""A hashed maximum-entropy language model that is trained on a corpus and scores its texts."""
