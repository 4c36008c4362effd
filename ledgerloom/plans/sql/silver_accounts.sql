WITH {{landed}}
SELECT * EXCLUDE (credit, balance) FROM history
