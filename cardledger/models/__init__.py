"""Models trained on loan applications, transactions and customer records."""
