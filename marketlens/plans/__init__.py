"""End-to-end jobs that read input folders, run transformations and write the results.

Each job writes its tables under ``target``, or under a new shared folder if none is given.
"""
