"""DataFrame operators: pages, reviews, warehouse tables, views, audits, frontier, analytics."""
