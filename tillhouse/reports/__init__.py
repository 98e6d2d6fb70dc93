"""Reports on revenue, customers, web traffic and late-arriving data."""
