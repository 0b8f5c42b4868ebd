"""Daily epidemic case reports: exploration, date parsing, latest reports and trends."""
