"""Entry points that read a table folder and run one job end to end."""
