"""The batch jobs, by business area.

Every job takes a session and the ``source`` folder of a shop, and returns a DataFrame. A job that
changes data also takes a ``target`` folder and publishes there; without one it is a trial run
whose output lasts as long as the application.
"""
