"""Named jobs: each takes a session and the folder holding the input tables and
returns the job's result as a DataFrame. They compose `riffle.sources` and
`riffle.operators`; the stream forms are in `riffle.streaming`."""
