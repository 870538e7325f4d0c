"""Analyses of hosts, headers, stylesheets and page weight that go beyond the monthly reports."""
