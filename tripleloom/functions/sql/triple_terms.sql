-- The terms of the line in `value`; all are empty if it is no triple.
regexp_extract(
    value,
    '(?s)^[ \t]*<([^<> \t]+)>[ \t]+<([^<> \t]+)>[ \t]+(?:<([^<> \t]+)>|"(.*)"(?:@([A-Za-z0-9-]+)|\^\^<([^<> \t]+)>)?)[ \t]*\.[ \t]*$',
    ['subject', 'predicate', 'iri', 'text', 'lang', 'datatype']
)
