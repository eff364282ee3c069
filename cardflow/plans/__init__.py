"""Jobs composed from the operators: report publishing, exports, backfills and restatements."""
