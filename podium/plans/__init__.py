"""Jobs over whole tables: each takes a session and the folder of tables."""
