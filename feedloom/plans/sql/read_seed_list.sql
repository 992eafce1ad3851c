-- URLs of the 'services' seed list.
SELECT seq, url FROM sites WHERE list_name = 'services'
