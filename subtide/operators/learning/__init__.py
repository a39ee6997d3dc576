"""MLlib models for customer usage segmentation, churn risk scoring and churn reason classification."""
