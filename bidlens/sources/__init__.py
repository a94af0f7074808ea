"""Sources: the warehouse tables, raw text logs and the app dictionary."""
