"""Product graph analytics based on co-purchases and clickstream transitions."""
