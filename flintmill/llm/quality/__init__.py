"""A k-nearest-neighbour classifier for document quality."""
