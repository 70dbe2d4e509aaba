"""Jobs built from the operators: base tables, tags, reports, models and publishing."""
