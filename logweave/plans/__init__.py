"""End-to-end plans: the four reports, further views, table loads and report requests."""
