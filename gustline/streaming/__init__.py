"""Structured Streaming jobs.

No job uses a watermark, because readings can arrive days late and none may be dropped. Each job
processes the available data and stops. Jobs that return their query keep running if `every` is set
to a trigger interval, such as "5 minutes".
"""
