"""Column expressions shared by every job: parsing, exact rounding, labels, KPIs."""
