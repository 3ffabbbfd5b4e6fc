"""Machine learning jobs: forecasting, classification, topic modeling and entity resolution."""
