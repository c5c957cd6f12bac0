"""Jobs: read a landed log, build tables, publish them and report on them.

Every job function takes a session and the folder holding the landed line
tables and returns a DataFrame; jobs that build tables write them first and
return what was published.
"""
