"""Layer transforms (staging, core, serving), metrics, reports and suites."""
