"""Reading feeds and schemas, storing and auditing tables, SQL over named tables."""
