"""Models trained on the records: prediction, recommendation, topic modeling and name matching."""
