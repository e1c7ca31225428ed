"""Jobs over the project's tables: each function takes a session and the tables' folder."""
