"""Tables that are updated incrementally, from scheduled loads or from a stream.

No job here sets a watermark: late rows are never dropped, and the final result equals that of a
batch run over all rows. Each job keeps its table and its checkpoint in one folder, and resumes from
there on restart.
"""
