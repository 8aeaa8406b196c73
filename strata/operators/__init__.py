"""Table operators: sinks and table maintenance, keyed upserts, change history,
latest-version reduction and declarative data checks."""
