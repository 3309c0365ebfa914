"""Machine learning on trips and links, with feature engineering in Spark and model training in MLlib."""
