"""Customer success metrics: churn, support and the correlation between them."""
