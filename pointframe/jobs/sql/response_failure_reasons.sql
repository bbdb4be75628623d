WITH {{replies}},
{{reasons}}
SELECT * FROM reasons
