"""Standard business questions and reference answers for evaluating an analytics agent."""
