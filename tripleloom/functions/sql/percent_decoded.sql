-- The text in `encoded` with its escapes decoded, one UTF-8 sequence at a time; null if one is bad.
CASE WHEN regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*') THEN coalesce(array_to_string(
    list_transform(
        regexp_extract_all(
            encoded,
            '(?i)[^%]+|%(?:C[2-9A-F]|D.)%[89AB].|(?:%E0%[AB].|%E[1-9A-F]%[89AB].)(?:%[89AB].)?|(?:%F0%[9AB].|%F[1-3]%[89AB].|%F4%8.)(?:%[89AB].){0,2}|%..'
        ),
        lambda piece: coalesce(try(url_decode(piece)), chr(65533))
    ),
    ''
), '') END
