"""Domain-neutral DataFrame operators, parameterised by column names and keys."""
