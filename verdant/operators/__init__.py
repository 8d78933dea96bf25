"""DataFrame -> DataFrame operators: extraction, pagination, merges, queue work, reports."""
