"""Questions about the program. Each report takes a session and the tables' location, and changes no table."""
