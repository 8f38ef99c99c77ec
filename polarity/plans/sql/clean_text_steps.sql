-- Each cleaning stage of every corpus text.
SELECT id, text, lowered, no_links, no_mentions, letters_only,
       regexp_replace(letters_only, '[\s\x0b]+', ' ', 'g') AS cleaned
FROM (SELECT *, regexp_replace(no_mentions, '[^a-zA-Z\s\x0b]', '', 'g') AS letters_only
  FROM (SELECT *, regexp_replace(no_links, '@[A-Za-z0-9_]+', '', 'g') AS no_mentions
    FROM (SELECT *, regexp_replace(lowered, 'http[^\s\x0b]+', '', 'g') AS no_links
      FROM (SELECT id, text, lower(text) AS lowered FROM labeled_train))))
