"""Models trained on the logs. Each is saved after training and loaded from storage for inference."""
