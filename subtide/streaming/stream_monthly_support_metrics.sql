-- uses: monthly_support_metrics
FROM monthly_support_metrics
