"""DataFrame-in, DataFrame-out analysis operators.

Every frame carries ``edition`` as its leading key, so one operator serves a
single edition or all of them at once without mixing them.
"""
