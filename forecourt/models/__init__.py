"""Models trained on the offer history. Training and scoring both run on Spark."""
