"""Feature encoding and the two detectors: a random forest and an isolation forest."""
