"""End-to-end jobs over landed topic tables, one function per job.

Each job takes a session and the folder holding the landed tables
(``sensor_messages``, ``alert_messages``, ``alert_rules``) and returns its
result as a DataFrame; jobs with outputs also have a ``run_*`` form that
writes them.
"""
