"""Jobs composed from the operators: bronze loads, silver cleaning, gold KPIs, reports,
integrity audits, trends, approximate KPIs, models and the daily refresh."""
