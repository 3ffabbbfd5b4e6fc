"""Test suite. All people, papers, pages and identifiers in the test data are fictional."""
