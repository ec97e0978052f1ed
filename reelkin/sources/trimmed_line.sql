regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
