"""DataFrame-to-DataFrame operators: sessions, reports, typing, merges, KPIs."""
