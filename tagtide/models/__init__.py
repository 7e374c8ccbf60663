"""Machine learning jobs on the feed: forecasting, classification, recommendation and clustering."""
