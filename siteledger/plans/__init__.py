"""Jobs of (session, data folder): each reads the input tables it needs and returns a DataFrame."""
