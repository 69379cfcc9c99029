-- All mentions of the keys that the service ever counted.
WITH keys AS ${counted_keys}
SELECT * FROM ${mentions_of_keys}
