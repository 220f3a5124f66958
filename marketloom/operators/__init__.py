"""Domain-agnostic DataFrame operators, parameterised by column names and keys."""
