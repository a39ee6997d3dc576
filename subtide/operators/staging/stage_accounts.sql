SELECT * RENAME (churn_flag AS customer_churn_flag) FROM accounts
