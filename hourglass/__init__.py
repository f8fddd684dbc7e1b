"""hourglass: a Spark-native timesheet audit and payroll engine.

It cleans a month of mentors' logged time entries, matches them to students
and mentors, classifies and audits each entry with ordered rules, flags long
working days and repeated no-shows, and builds per-mentor payroll and
per-student summaries. Every step is a DataFrame transformation, so the same
code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
