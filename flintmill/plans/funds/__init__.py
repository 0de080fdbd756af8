"""Mutual funds: extraction from stored pages, daily ranking, and segmentation."""
