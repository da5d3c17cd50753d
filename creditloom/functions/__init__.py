"""Column expressions that use only built-in Spark functions and are safe with ANSI mode on or off."""
