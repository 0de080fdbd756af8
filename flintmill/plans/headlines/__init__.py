"""News headlines: text features and classification by category."""
