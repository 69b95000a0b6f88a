"""Data quality checks that gate a build, and health reports for the links, the snapshot and the crawl."""
