-- uses: message_findings
SELECT * FROM message_findings WHERE topic = 'ICU_room'
