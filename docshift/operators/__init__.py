"""Table operators that know no domain column names."""
