"""The analyses, each a DataFrame function plus a job over a folder of tables."""
