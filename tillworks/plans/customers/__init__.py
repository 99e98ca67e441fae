"""Customer accounts, demographics, value and churn."""
