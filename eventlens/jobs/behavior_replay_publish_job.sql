-- Every behaviour feed line, unchanged, as one message value.
SELECT line AS value FROM feed_lines WHERE feed = 'behavior'
