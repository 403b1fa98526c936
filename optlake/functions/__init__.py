"""Column expressions shared by the operators: dates and calendars, the normal distribution,
and the feed's text parsing rules.  All are built-in Spark expressions that run inside
whole-stage code generation."""
